"""Brute-force Python references for jobs that SQL can't express. They share no library code."""
