"""Jobs that turn headlines and speeches into tokens, stems and document-term matrices."""
