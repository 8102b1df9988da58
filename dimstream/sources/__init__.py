"""Reading inputs: landing files as numbered lines and the stored input
tables of a data folder."""
