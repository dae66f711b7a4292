"""Layered builds: which operators feed which, materialisation and the daily job."""
