"""Ready-made queries over a folder of exported tables, each with a (spark, folder) signature."""
