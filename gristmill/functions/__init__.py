"""Column expressions shared by the operators. Everything here builds
``pyspark.sql.Column`` objects, so it runs inside whole-stage codegen."""
