"""Preparing storm fixes, modelling storm status and rapid intensification, and scoring new files."""
