"""Column-expression builders. Everything here returns a pyspark ``Column`` and runs JVM-side."""
