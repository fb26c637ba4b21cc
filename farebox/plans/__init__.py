"""Named analyses and loads over the feed tables, each a function of (spark, data_dir)."""
