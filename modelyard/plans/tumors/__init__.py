"""Classification of tumour samples as malignant or benign from thirty cell features."""
