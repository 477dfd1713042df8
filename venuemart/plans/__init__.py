"""Jobs: chains of operators with their reads, stages and table writes."""
