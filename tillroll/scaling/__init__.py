"""Building blocks that handle data skew, where one key holds a large share of all rows."""
