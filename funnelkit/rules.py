"""Business rule lists.

These values define the business: they must match the CRM's labels exactly,
so they are kept here as plain data, in the order the rules apply.
"""

# Lead source groups (exact, case-sensitive source titles).
PAID_SOURCES = ("Facebook Leads", "Facebook Postlink", "Google Pesquisa")
ORGANIC_SOURCES = ("Instagram", "Facebook", "CRM Bônus", "Acesso Direto ao Site")
ADS_SOURCES = ("Google Pesquisa", "Facebook Leads")
GOOGLE_ADS_SOURCE = "Google Pesquisa"
FACEBOOK_ADS_SOURCE = "Facebook Leads"

# Stores left out of the marketing lead view when the exclusion is switched on.
EXCLUDED_LEAD_STORES = ("PLÁSTICA", "HOMA", "CENTRAL", "PRAIA GRANDE")

# Evaluation-visit procedure names.
EVAL_PREFIX = "AVALIAÇÃO "
EVAL_2 = (
    "AVALIAÇÃO ESTÉTICA",
    "AVALIAÇÃO INJETÁVEIS E INVASIVOS",
)
EVAL_5 = EVAL_2 + (
    "AVALIAÇÃO TATUAGEM",
    "AVALIAÇÃO DEPILAÇÃO",
    "AVALIAÇÃO MEDICINA ESTÉTICA",
)
EVAL_15 = EVAL_5 + (
    "AVALIAÇÃO MAMOPLASTIA",
    "AVALIAÇÃO PLÁSTICA DE ABDÔMEN",
    "AVALIAÇÃO MAMOPLASTIA COM PRÓTESE",
    "AVALIAÇÃO LIPOASPIRAÇÃO",
    "AVALIAÇÃO PRÓTESE DE MAMA",
    "AVALIAÇÃO RINOPLASTIA",
    "AVALIAÇÃO BLEFAROPLASTIA",
    "AVALIAÇÃO RITIDOPLASTIA",
    "AVALIAÇÃO CIRURGIA ÍNTIMA",
    "SEGUNDA OPINIÃO (AVALIAÇÃO CIRURGIA)",
)

# Appointment cohorts: (exact status labels, exact procedure names).
COHORTS = {
    "booked": (("Atendido", "Falta"), EVAL_2),
    "attended": (("Atendido",), EVAL_2),
    "upcoming": (("Agendado", "Confirmado"), EVAL_2),
    "agent_credited": (("Agendado", "Atendido", "Confirmado", "Aguardando", "Falta"), EVAL_2),
    "funnel_attended": (("Atendido",), EVAL_15),
    "funnel_other": (("Agendado", "Falta", "Cancelado", "Abandono", "Confirmado"), EVAL_15),
}
COHORT_NAMES = tuple(COHORTS)

# Loose, case-insensitive label tests behind the appointment flags.
EVALUATION_WORD = "AVALIAÇÃO"
BOOKED_WORDS = ("Atendido", "Falta")
ATTENDED_WORDS = ("Atendido",)
SCHEDULED_WORDS = ("Agendado",)
MISSED_WORDS = ("Falta", "Cancelado")

# Agenda outcome when a lead matched no funnel appointment.
NOT_IN_AGENDA = "Não está na agenda"
# Stored-history "other status" set (Abandono is not counted there).
HISTORY_OTHER_STATUSES = ("Agendado", "Falta", "Cancelado", "Confirmado")

# Valid sales.
SALE_COMPLETED_STATUS = "completed"
SALE_FINALISED_LABEL = "Finalizado"
BACK_OFFICE_SELLER = "BKO VENDAS"
EXCLUDED_SALE_STORE = "PRAIA GRANDE"

# Lead status that counts as converted on the lead dashboard.
CONVERTED_STATUS = "Convertido"

# Treatment category keywords, in priority order: (keyword, category).
# The first keyword found in the text (ignoring case, not accents) wins.
CATEGORY_KEYWORDS = (
    ("Preenchimento", "Preenchimento"),
    ("Botox", "Botox"),
    ("Ultraformer", "Ultraformer"),
    ("Ultrassom", "Ultraformer"),
    ("Gordura", "Enzimas"),
    ("Enzimas", "Enzimas"),
    ("Lavieen", "Lavieen"),
    ("Sculptra", "Bioestimulador"),
    ("Bioestimulador", "Bioestimulador"),
    ("Institucional", "Institucional"),
    ("Crio", "Crio"),
    ("Criolipólise", "Crio"),
    ("Limpeza", "Limpeza"),
    ("olheiras", "Preenchimento"),
    ("prolipo", "Enzimas"),
    ("Prolipo", "Enzimas"),
    ("rugas", "Botox"),
    ("gluteomax", "Gluteo Max"),
    ("Glúteo Max", "Gluteo Max"),
    ("preenchimentocorporal", "Preenchimento Corporal"),
    ("preenchimentocorporaltodas", "Preenchimento Corporal"),
    ("Lipoaspiração", "Lipoaspiração"),
    ("Abdominoplastia", "Abdominoplastia"),
    ("Mastopexia", "Mastopexia"),
    ("Rinoplastia", "Rinoplastia"),
    ("Prótese de Mama", "Prótese de Mama"),
    ("Mamoplastia Redutora", "Mamoplastia"),
    ("Mamoplastia", "Mamoplastia"),
    ("Cirurgia", "Cirurgia"),
    ("Silicone", "Prótese de Mama"),
)
UNDEFINED_CATEGORY = "Indefinido"

# Exact fallbacks tried in order while the category is still undefined:
# (field, value, category).
CATEGORY_FALLBACKS = (
    ("source", "Indique e Multiplique", "Cortesia Indique"),
    ("source", "CRM BÔNUS", "Cortesia CRM Bônus"),
    ("message", "Lead Pop Up de Saída. Ganhou Peeling Diamante.", "Cortesia PopUpSaida Peeling_D"),
    ("message", "Lead Pop Up de Saída. Ganhou Massagem Modeladora.", "Cortesia PopUpSaida Mass_Mod"),
    ("message", "Lead salvo pelo modal de WhatsApp da Isa", "Quer Falar no Whatsapp"),
)
# Final override: this category becomes the second when utm_content contains
# the marker (case-sensitive).
CATEGORY_OVERRIDE = ("Preenchimento", "preenchimentocorporal", "Preenchimento Corporal")

# Staff scorecards.
SHIFT_MORNING = "Manhã"
SHIFT_AFTERNOON = "Tarde"
SHIFTS = (SHIFT_MORNING, SHIFT_AFTERNOON)
ALL_SHIFTS_SECTION = "Geral"
TOTAL_LABEL = "Total"
STORE_SIZES = ("P", "M", "G")
AGENT_SHEET = "atendentes"
CONSULTANT_SHEET = "consultoras"
NO_AGENT = "_não disponível"
# Message status codes that mean "booked from this lead".
BOOKING_STATUS_CODES = ("agd", "jag")
# Appointment-report procedure-group codes and their labels.
PROCEDURE_GROUPS = (
    ("aesthetic", "Estética"),
    ("hair_removal", "Depilação"),
    ("invasive", "Injetáveis e Invasivos"),
    ("surgery", "Cirurgia"),
    ("tattoo", "Tatuagem"),
)
FOLLOWUP_ENTRIES = "entries"
FOLLOWUP_COMMENTS = "comments"

# Funnel defaults.
PREVIEW_ROWS = 5
PREVIEW_SEED = 123
PAGE_SIZE = 100
