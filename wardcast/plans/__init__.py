"""Composed jobs. Each public function takes a SparkSession and the folder of
input tables and returns a DataFrame; nothing is collected to the driver."""
