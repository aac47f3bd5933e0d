"""Jobs: each reads the tables of a data folder and runs one chain of operators."""
