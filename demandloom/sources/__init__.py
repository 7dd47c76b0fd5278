"""Input readers and output writers: Parquet, CSV, spreadsheets and a paginated JSON API."""
