"""Analytics on the warehouse tables. Each analysis takes DataFrames, either read from storage or computed."""
