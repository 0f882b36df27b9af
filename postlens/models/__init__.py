"""Linear text classifiers. A fitted model is a table of term weights plus a few scalars."""
