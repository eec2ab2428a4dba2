"""Next-close models, fitted and scored for all tickers at once."""
