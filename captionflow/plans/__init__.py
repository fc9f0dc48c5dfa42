"""Jobs: operators composed over the landed tables and the lake, one function per job.

Every job takes the Spark session and the folder holding the landed tables, plus optional
parameters, and returns a DataFrame.  Jobs that write tables do so before returning and
return what they read back.
"""
