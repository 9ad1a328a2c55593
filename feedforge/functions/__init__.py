"""Column-expression helpers: JSON as VARIANT, money, time text, text cleanup.

Everything here builds native Spark expressions, so it runs inside
whole-stage codegen with no Python on the executors.
"""
