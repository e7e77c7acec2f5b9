"""Jobs of (spark, root) and composite runs built from the operators."""
