"""Models trained on accounting data. Results do not depend on how the input is partitioned."""
