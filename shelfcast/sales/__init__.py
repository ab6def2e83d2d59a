"""Sales analysis: revenue reports and the effects of promotions, prices and seasonality on demand."""
