"""Reading, conforming, cleaning and writing the tables the jobs consume."""
