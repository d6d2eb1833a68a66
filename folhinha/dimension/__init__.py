"""Date dimensions and the tables derived solely from them."""
