"""Stream jobs over the receipt, weather and profile feeds."""
