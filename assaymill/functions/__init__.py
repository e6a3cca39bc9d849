"""Row-level column expressions for records, molecules and measurements.

Most expressions use Spark built-in functions and run inside the JVM; path enumeration
uses Arrow UDFs. Nested lambdas are written in Spark SQL, which is more readable than
the Python equivalent, so most functions take the *names* of their input columns.
"""
