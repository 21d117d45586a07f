"""DataFrame -> DataFrame operators over the app's logs.

Operators never read the clock, collect rows to the driver or call Python per
row; every one is a lazy Spark plan that the caller can compose, persist or
write.
"""
