"""Defaults, limits and naming conventions shared by all jobs."""

# Detection: the default model, and the confidence threshold that a detection must exceed.
DEFAULT_MODEL = "best_1"
MIN_CONFIDENCE = 0.25
DEFAULT_NETWORK = "net_1"

# Polygons are stored in frame pixels (native camera resolution). A photo's frame scale is the number of frame
# pixels per photo pixel. Jobs take it as a parameter and by default assume that photos are downscaled by 8x.
FRAME_SCALE = 8.0
CAMERA_SCALE = 1.0

# Bounding boxes with at least this intersection over union (IoU) are treated as the same piece of food.
DUPLICATE_IOU_THRESHOLD = 0.5

# Portion model: assumes that the plate spans 500 frame pixels and every food has a uniform height of 2 cm.
ASSUMED_PLATE_PX = 500.0
FOOD_HEIGHT_CM = 2.0

# Fallback entry for foods that are missing from the catalogue.
DEFAULT_FOOD = "default"

# Defaults and limits of the upload form.
DEFAULT_USER = "USER_101"
DEFAULT_PLATE_CM = 26.0
MIN_PLATE_CM = 10.0
MAX_PLATE_CM = 50.0
PHOTO_EXTENSIONS = ("png", "jpg", "jpeg")

# Photo and overlay paths, relative to the photo root.
IMAGE_FOLDER = "data/images/"
OVERLAY_FOLDER = "data/annotated/"
OVERLAY_PREFIX = OVERLAY_FOLDER + "annotated_"
TEMP_PREFIX = "temp_"

# Meals per gallery page.
PAGE_SIZE = 10
