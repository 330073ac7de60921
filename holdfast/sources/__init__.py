"""Read inputs with schema enforcement and write results."""
