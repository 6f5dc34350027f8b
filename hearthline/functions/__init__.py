"""Column expressions that use only Spark's built-in functions and run in the JVM.

Building a large expression takes thousands of JVM calls, which a streaming query would repeat for every micro-batch.
Operators therefore cache expressions that depend only on column names.
"""
