"""Text corpus preprocessing for language model training.

The operators take DataFrames and read only the columns listed in their docstrings, so other input columns never
collide with output columns. `sunfleet.llm.queries` applies each operator to landed tables with the default settings.
Nothing else in the library depends on this package.
"""
