"""Query plans over the stored tables and the sample sheet."""
