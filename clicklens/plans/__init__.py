"""Job plans: each public function takes a SparkSession and the folder of
the input tables (plus its own parameters) and returns the job's result as
a DataFrame.  These are the entry points a scheduler or a notebook calls."""
