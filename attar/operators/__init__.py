"""The shop's analyses as DataFrame-to-DataFrame functions.

Modules group the analyses by business area. Functions take conformed
DataFrames (see ``attar.sources.tables``) and return a lazy DataFrame; none
triggers a Spark action unless its docstring says it writes or fits.
"""
