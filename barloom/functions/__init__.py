"""Expression builders and helpers that do not depend on a DataFrame.

Most return Spark SQL strings, which are easy to compose and reach the JVM in a single call. This reduces
overhead in wide projections of around a hundred columns.
"""
