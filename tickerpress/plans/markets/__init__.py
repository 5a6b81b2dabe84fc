"""Market data jobs: vendor downloads, intraday bars and daily quotes."""
