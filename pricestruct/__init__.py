"""pricestruct: market price-structure analytics as Spark DataFrame jobs.

Bars from ticks, point-in-time support/resistance levels, bounce and breakout
signals, outcome labelling, strategy rotation, calendar cycles and a learned
daily allocation over strategy equity curves.  Every operator is a lazy
``DataFrame -> DataFrame`` function; jobs in :mod:`pricestruct.plans` wire them
to stored tables.
"""

__version__ = "0.1.0"
