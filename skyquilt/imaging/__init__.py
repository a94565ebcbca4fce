"""NumPy helpers that tasks apply to a file, or to a stack of images of shape (image, row, column, band)."""
