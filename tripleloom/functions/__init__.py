"""Column expressions over RDF terms and their values.

An evaluation error, such as arithmetic on a string, returns null and never fails the job. A filter
then drops the solution and a computed variable stays unbound, as in SPARQL. Apart from token
counting, everything here is a native Spark expression.
"""
