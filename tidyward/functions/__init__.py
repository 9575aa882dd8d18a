"""Column expressions for parsing dirty text. They use only built-in Spark functions and never raise on bad input."""
