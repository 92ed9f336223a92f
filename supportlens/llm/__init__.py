"""Operators that turn raw text tables into training data: filtering, deduplication, decontamination, packing."""

from supportlens.llm.memory import return_freed_memory

# Workers import this package with the first function that they run.
return_freed_memory()
