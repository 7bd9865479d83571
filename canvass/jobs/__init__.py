"""Runnable jobs: each reads the survey tables of a folder, computes one report and writes it."""
