"""Bronze, silver and gold layers for air-quality sensor fleets, and the analyses built on them."""

__version__ = "0.1.0"
