"""Edit-conflict analytics for wiki revision feeds, on Spark DataFrames."""
