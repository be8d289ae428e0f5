"""Rating scales for temperature and pollutants. Labels appear in reports and are in Spanish."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from airstrata.functions import ColumnOrName
from airstrata.functions.numbers import nan_to_null

UNKNOWN = "Desconocido"


@dataclass(frozen=True)
class Band:
    """A labeled range with an upper `bound`, which is exclusive unless `inclusive` is set."""

    label: str
    bound: float
    inclusive: bool = False


@dataclass(frozen=True)
class Scale:
    """Bands in ascending order, with `top_label` for values above the last band."""

    bands: tuple[Band, ...]
    top_label: str

    @property
    def labels(self) -> tuple[str, ...]:
        return (*(band.label for band in self.bands), self.top_label)

    def label(self, value: ColumnOrName) -> Column:
        """Return the label for a value, or `Desconocido` for null and NaN."""
        return self._choose(value, self.labels, UNKNOWN)

    def severity(self, value: ColumnOrName) -> Column:
        """Return the zero-based index of a value's label, or null for null and NaN."""
        return self._choose(value, tuple(range(len(self.labels))), None)

    def _choose(
        self, value: ColumnOrName, results: tuple, null_result: str | None
    ) -> Column:
        value = nan_to_null(value)
        case_expr = F.when(value.isNull(), null_result)
        for band, result in zip(self.bands, results):
            in_band = value <= band.bound if band.inclusive else value < band.bound
            case_expr = case_expr.when(in_band, result)
        return case_expr.otherwise(results[-1])


def build_air_quality_scale(
    moderate_min: float, moderate_max: float, harmful_max: float
) -> Scale:
    """Build the four-level air quality scale from a pollutant's thresholds."""
    bands = (
        Band("Buena", moderate_min),
        Band("Moderada", moderate_max, inclusive=True),
        Band("Dañina", harmful_max, inclusive=True),
    )
    return Scale(bands, "Peligrosa")


# Thresholds are in µg/m³ for pollutants and in °C for temperature.
PM25 = build_air_quality_scale(12, 35, 55)
CO = build_air_quality_scale(4400, 9400, 12400)
NO2 = build_air_quality_scale(40, 90, 120)
O3 = build_air_quality_scale(60, 120, 180)
TEMPERATURE = Scale(
    (Band("Frío", 10), Band("Fresco", 20), Band("Agradable", 30)), "Caluroso"
)

# Thresholds above which PM2.5 is rated harmful and dangerous, respectively.
HARMFUL_PM25 = PM25.bands[1].bound
DANGEROUS_PM25 = PM25.bands[2].bound

# Maps each rated measure to its label column and scale, in report order.
RATINGS = {
    "pm2_5_level": ("pm25_label", PM25),
    "co_level": ("co_label", CO),
    "no2_level": ("no2_label", NO2),
    "o3_level": ("o3_label", O3),
    "temperature_c": ("weather_label", TEMPERATURE),
}
