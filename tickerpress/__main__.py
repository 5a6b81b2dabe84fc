"""Entry point for ``python -m tickerpress`` and ``spark-submit``."""

from tickerpress.cli import main

if __name__ == "__main__":
    main()
