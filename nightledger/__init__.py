"""nightledger: a nightly card-transaction warehouse and fraud report on Spark.

The library stages daily transaction files, terminal and blacklist workbooks
and operational extracts; keeps terminal, card, account and client dimensions
current (SCD1); appends transaction and blacklist facts; and reports
transactions tied to an ended account contract or an invalid passport.
Everything is expressed as DataFrame plans so Catalyst and AQE choose the
physical strategy.
"""

__version__ = "0.1.0"
