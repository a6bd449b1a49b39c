"""The housing study: load sales and predict prices from neighbourhood statistics."""
