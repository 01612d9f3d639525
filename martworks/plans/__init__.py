"""Query plans: the sales mart, its reports, analytics, loads and mart maintenance."""
