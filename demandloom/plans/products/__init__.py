"""Monthly product and product family sales for the household goods manufacturer."""
