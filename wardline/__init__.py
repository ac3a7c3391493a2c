"""Hospital operations analytics on Spark.

Three event feeds (admissions, bed status changes and diagnoses) land in raw *bronze* tables, are
cleaned into *silver* dimensions and facts, and are summarized in *gold* KPI tables. The README
describes the package layout and shows how to run the jobs.
"""

__version__ = "0.1.0"
