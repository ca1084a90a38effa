"""Study configuration: locations, year range and land classes."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LandClass:
    """A land cover class and its three identifiers.

    Attributes:
        key: Short name, used in column names.
        name: English name, used by the coverage sheets.
        label: Portuguese label, used by the transition exports.
    """

    key: str
    name: str
    label: str


# Classes used by the standard analyses. Spelling matches the map legend.
URBAN = LandClass("urban", "4.2. Urban Area", "Área Urbanizada")
PASTURE = LandClass("pasture", "3.1. Pasture", "Pastagem")
FARM_CLASSES = (
    PASTURE,
    LandClass("cane", "3.2.1.2. Sugar cane", "Cana"),
    LandClass("soybean", "3.2.1.1. Soybean", "Soja"),
    LandClass("coffee", "3.2.2.1. Coffee", "Café"),
    LandClass("citrus", "3.2.2.2. Citrus", "Citrus"),
    LandClass("plantation", "3.3. Forest Plantation", "Silvicultura"),
    LandClass("mosaic", "3.4. Mosaic of Uses", "Mosaico de Usos"),
)

DECADE = 10


@dataclass(frozen=True)
class Study:
    """Parameters shared by ingestion, quality checks and analyses.

    Attributes:
        anchor: Geocode of the city whose comparison group is flagged during a build and shown in
            the ``anchor_`` views. All other analyses treat every municipality as an anchor.
        state: The state shown in single-state reports.
        peer_count: Number of peer cities of similar population in an anchor's comparison group.
        first_year: First mapped year, and the baseline for all growth metrics.
        last_year: Last mapped year.
        urban: The class whose expansion is studied.
        pasture: The origin class whose share of that expansion is studied.
        farm_classes: The classes that count as farming.
    """

    anchor: int = 3500001
    state: str = "SP"
    peer_count: int = 5
    first_year: int = 1985
    last_year: int = 2025
    urban: LandClass = URBAN
    pasture: LandClass = PASTURE
    farm_classes: tuple[LandClass, ...] = FARM_CLASSES

    def __post_init__(self) -> None:
        if self.peer_count < 1:
            raise ValueError("a comparison group needs at least one peer")
        if self.last_year - self.first_year < DECADE:
            raise ValueError("a study must span at least one decade")

    @property
    def years(self) -> range:
        """All mapped years, from first to last inclusive."""
        return range(self.first_year, self.last_year + 1)

    @property
    def decade_years(self) -> range:
        """The years in which a decade starts or ends."""
        return self.years[::DECADE]

    @property
    def decades(self) -> list[str]:
        """Period labels for the study's complete decades, such as ``1985-1995``, oldest first."""
        return [f"{year}-{year + DECADE}" for year in self.decade_years[:-1]]

    @property
    def full_span(self) -> str:
        """The label of the period spanning all complete decades."""
        return f"{self.first_year}-{self.decade_years[-1]}"


DEFAULT_STUDY = Study()
