"""Jobs that read a source, apply the operators and publish the results.

Each job takes ``(spark, source)``, then a ``target`` directory if it writes tables, and then its
own options as keyword arguments. It returns the data it wrote or computed.
"""
