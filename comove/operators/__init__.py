"""Generic ``DataFrame -> DataFrame`` operators for time series.

Most take ``keys``, the columns that identify a series. Without keys, the whole table is treated as one series.
"""
