"""PySpark clickstream jobs for a web shop.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources``
readers and writers, ``plans`` batch jobs and reports, and ``streaming`` the streaming jobs.
"""

__version__ = "0.1.0"
