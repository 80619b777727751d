"""Hearthlake: a Spark data lake for municipal housing complaints."""

__version__ = "0.1.0"
