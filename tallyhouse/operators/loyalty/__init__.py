"""Restaurant sales and the loyalty programme."""
