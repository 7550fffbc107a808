"""DataFrame-to-DataFrame transformations.

Operators accept raw tables as ingested: rows duplicated by redelivery are counted once.
"""
