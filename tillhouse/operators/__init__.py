"""DataFrame operators that Spark does not provide. All are domain-agnostic and tolerate key skew."""
