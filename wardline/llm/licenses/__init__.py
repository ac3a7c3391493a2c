"""License detection for the files in a source tree.

:mod:`matching` compares texts against the :mod:`templates` of known licenses. :mod:`scan` resolves
files that have no notice of their own using the nearest license file up the directory tree.
"""
