"""ledgerflow: public budget-execution data to analysis-ready tables on Spark."""

__version__ = "0.1.0"
