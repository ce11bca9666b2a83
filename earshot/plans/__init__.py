"""Query plan building blocks that stay balanced under data skew."""
