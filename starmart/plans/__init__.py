"""ETL plans that transform raw extracts and load them into a star schema."""
