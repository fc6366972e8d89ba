"""Operators that turn a crawl into training text: language identification,
duplicate removal, benchmark decontamination, text extraction, quality and
toxicity scores, URL filtering, web archives and source mixing.

Each operator takes any DataFrame plus the names of its columns. ``queries``
applies them to the tables of a folder.
"""
