"""Lazy DataFrame transformations that make up the daily reports.

Functions named ``with_...`` add columns without adding or removing rows. Unless documented
otherwise, functions that take daily feed rows accept duplicates and count them once.
"""
