"""Generic DataFrame operators that are independent of the registry and robust to key skew."""
