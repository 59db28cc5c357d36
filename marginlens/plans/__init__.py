"""Jobs: whole queries over a folder of inputs, and the load, refresh and merge pipelines."""
