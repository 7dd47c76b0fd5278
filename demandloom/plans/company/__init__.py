"""Company-level plans covering both businesses with monthly data."""
