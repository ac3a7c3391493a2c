"""Type aliases for the table stores that a job can read from and write to."""

from wardline.sources.database import Database
from wardline.sources.extract import Extract
from wardline.sources.tables import Warehouse

Source = Warehouse | Database | Extract
Target = Warehouse | Database
